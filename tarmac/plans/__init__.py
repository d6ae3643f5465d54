"""Feature presets and the end-to-end flight jobs built on them."""
