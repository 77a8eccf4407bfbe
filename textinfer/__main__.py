from textinfer.cli import main

main()
