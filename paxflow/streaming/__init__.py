"""Structured Streaming jobs over landed extract rows and observed flights.

Every job reads its source with a declared schema, keeps its progress in a
checkpoint folder and writes with idempotent steps, so a stop and restart from
the same checkpoint neither loses nor doubles a row.
"""

from paxflow.streaming.movement_streams import stream_daily_departures

__all__ = [
    
    
    
]
