"""Readers and writers: input tables, text, SequenceFiles, MapFiles, keyed
tables, archives, routed outputs and the shared work folder."""
