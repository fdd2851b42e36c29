"""Silver layer: parse workbooks into typed registrations and stations and publish them as tables."""
