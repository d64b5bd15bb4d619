"""Fleet business logic, implemented as DataFrame transformations."""
