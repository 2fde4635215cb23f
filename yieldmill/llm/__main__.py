from yieldmill.llm.cli import main

main()
