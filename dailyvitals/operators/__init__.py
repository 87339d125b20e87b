"""DataFrame -> DataFrame operators, all keyed by ``user_id``."""
