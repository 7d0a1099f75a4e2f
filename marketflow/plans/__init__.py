"""Jobs: each takes (spark, folder of landed tables) and returns a DataFrame, writing its tables under the shared checkpoint folder when it has any."""
