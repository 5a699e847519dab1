"""Heat maps, map tiles and hot spots."""
