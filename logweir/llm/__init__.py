"""Operators that turn raw documents, web pages and embeddings into training data."""

import sys

from logweir.plans.shipping import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
