from tidehouse.cli import main

main()
