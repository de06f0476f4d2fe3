"""Healthcare plans: table specs, conforming steps, analyses, checks, the wide
table and the daily run, each built from the generic operators."""
