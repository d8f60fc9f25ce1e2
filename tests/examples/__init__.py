"""Edge-case tests for each rule, using small synthetic tables and hand-computed expected results."""
