"""Budget and audit analyses of the silver table that go beyond the standard reports."""
