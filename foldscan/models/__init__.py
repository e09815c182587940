"""Models trained on terms and logs."""
