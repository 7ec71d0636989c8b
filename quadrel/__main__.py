from quadrel.cli import main

main()
