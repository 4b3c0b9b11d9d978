from matchmill.cli import main

main()
