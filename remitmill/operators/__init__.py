"""DataFrame-to-DataFrame transformations, independent of how their input is stored."""
