"""Pattern mining on loans and searches: sketches, graphs and co-occurrence."""
