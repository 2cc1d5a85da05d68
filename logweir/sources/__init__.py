"""Source readers and record parsers. All schemas are explicit rather than inferred."""
