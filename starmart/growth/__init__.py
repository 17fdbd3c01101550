"""Scale up a source database with well-formed synthetic rows to test loads at any size."""
