from yieldmill.cli import main

main()
