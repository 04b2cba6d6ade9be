"""Silver layer: transform bronze data into the fact and dimension tables of the star schema."""
