"""Film-rental analytics and actor collaboration groups."""
