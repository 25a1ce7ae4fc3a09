from trawline.cli import main

main()
