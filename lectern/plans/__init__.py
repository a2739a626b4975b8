"""Jobs over a folder of stored tables: each function takes (spark, base) and
returns the DataFrame it computes; writers store results where asked."""
