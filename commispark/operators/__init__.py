"""DataFrame -> DataFrame operators of the commission engine."""
