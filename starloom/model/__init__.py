"""Table, dimension and fact specifications, and the order star schema built from them."""
