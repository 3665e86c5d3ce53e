"""Stop words for quality filtering. Their absence indicates that a text is not prose."""

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
the of and to a in is that it was for on are as with be by at this from have
der die das und den von zu mit ist nicht ein eine sich auf für im dem
le la les de des du et un une est que qui dans pour pas sur par en au
el los las y del se no por con una para es al lo
""".split()
