from ownerline.cli import main

main()
