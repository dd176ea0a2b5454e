"""Column expressions for table routing, row images, MySQL types and UTC time."""
