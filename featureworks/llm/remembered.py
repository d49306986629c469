"""Values of text pieces that return often, computed once per Python process."""

from __future__ import annotations

from collections.abc import Callable, Iterable


class Remembered(dict):
    """The value of each piece met so far; it starts anew when ``most`` pieces are exceeded.

    ``compute`` takes a list of pieces and returns their values.  Pieces of over ``longest``
    characters are forgotten after each call, so the memory stays bounded.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable], most: int = 1 << 19, longest: int = 64):
        super().__init__()
        self.compute, self.most, self.longest = compute, most, longest

    def all_of(self, texts: list[list[str]]) -> list[list]:
        """The values of the pieces of each text."""
        every = set().union(*texts)
        new = list(every.difference(self))
        if len(self) + len(new) > self.most:
            self.clear()
            new = list(every)
        self.update(zip(new, self.compute(new)))
        found = [[*map(self.__getitem__, own)] for own in texts]
        for piece in new:
            if len(piece) > self.longest:
                del self[piece]
        return found
