"""Models fitted to the quote history."""
