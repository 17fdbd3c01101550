"""Loading, refreshing and reshaping the star schema."""
