"""Writers: appends to file folders in several formats and message publishing."""
