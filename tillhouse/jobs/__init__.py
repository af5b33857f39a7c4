"""Jobs that modify tables. Each takes a ``Step`` first and is run by ``Warehouse.apply``."""
