"""Analysis logic: DataFrame-to-DataFrame transformations that write only to scratch tables."""
