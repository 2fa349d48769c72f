"""DataFrame -> DataFrame building blocks of the transform and the analyses."""
