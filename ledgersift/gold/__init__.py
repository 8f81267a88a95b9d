"""The dimensional mart: dimensions, case facts, consumer tables and case documents."""
