"""The star schema: one review fact table and seven dimensions."""
