from tickermere.cli import main

main()
