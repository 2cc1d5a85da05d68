from logweir.cli import main
from logweir.llm.commands import PROGRAM

main(program=PROGRAM)
