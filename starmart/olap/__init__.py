"""Ad-hoc aggregate queries, the sales cube, and cube navigation and export."""
