"""The load pipeline shared by all layouts, with its options and restart handling."""
