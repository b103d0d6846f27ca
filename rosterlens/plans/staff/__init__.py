"""Staff records: reading and cleaning the demographic extract and the pay-round files."""
