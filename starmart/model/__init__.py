"""The warehouse data model: table schemas, order milestones and date ranges."""
