"""Flight delay analyses: where delays occur, where they originate, and how they propagate through aircraft rotations.

Functions that take ``legs`` expect the cleaned output of :func:`wakeline.flights.legs.completed_legs`;
those that take ``raw`` expect uncleaned records, including cancelled and diverted legs. Duplicate rows are counted.
"""
