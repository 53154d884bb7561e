"""The customer and order warehouse: its inputs, vault, marts, reports, tests and build."""
