from pitwall.cli import main
from pitwall.llm import queries

main(modules=[queries])
