"""DataFrame transformations. Unless stated otherwise, ``posts`` has the 13 post fields."""
