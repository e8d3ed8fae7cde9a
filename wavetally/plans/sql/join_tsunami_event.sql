SELECT * FROM linked_tsunamis
