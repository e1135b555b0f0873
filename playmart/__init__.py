"""playmart: a music-streaming star-schema load built on Spark DataFrames.

Raw catalogue files and the app's event log become lake datasets (Parquet),
named bronze tables, versioned silver dimensions and a gold song-play fact.
Every step is a plain DataFrame function; I/O sits at the edges.
"""

from playmart.session import prepare, work_root

__all__ = ["prepare", "work_root"]
