"""Jobs that read a folder of tables, run the analyses and write results."""
