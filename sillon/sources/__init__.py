"""Reading and writing tables, CSV files, model releases and the prediction log."""
