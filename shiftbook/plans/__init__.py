"""Job compositions: operators wired over one data folder."""
