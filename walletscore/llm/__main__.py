from walletscore.llm.cli import main

main()
