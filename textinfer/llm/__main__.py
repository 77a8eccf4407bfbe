from textinfer.llm.jobs import main

main()
