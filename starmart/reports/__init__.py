"""Standard sales reports."""
