"""Source table and star schema definitions that drive every job."""
