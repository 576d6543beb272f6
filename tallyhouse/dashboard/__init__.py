"""Back-office dashboard panels."""
