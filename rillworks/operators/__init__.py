"""`DataFrame -> DataFrame` transformations for text lines and topic records. They perform no file I/O."""
