"""DataFrame-to-DataFrame transformations, independent of file I/O."""
