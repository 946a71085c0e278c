"""Jobs for tenders, awards and the resulting contracted capacity."""
