from walletscore.cli import main

main()
