"""Storage I/O for the source system, the landing zone and the warehouse."""
