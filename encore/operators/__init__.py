"""DataFrame -> DataFrame transforms: the star-schema model, reports and analyses."""
