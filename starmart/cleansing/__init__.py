"""Source table repair and cleansing. Results are written to new tables; the source is unchanged."""
