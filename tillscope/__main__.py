from tillscope.cli import main

main()
