"""Where data comes from and goes to: table folders, the lake, landing files and databases."""
