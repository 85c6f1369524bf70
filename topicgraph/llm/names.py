"""Names of persons: lists of common ones, and where names stand in a text.

A name is found by a listed given name, a listed surname beside another capitalised word, or a
form of address. It reaches over initials, particles and the surname, listed or not. Once a text
has named a person in full, the parts of that name are found alone as well.
"""

from __future__ import annotations

import re
from unicodedata import normalize

FEMALE = """
Abigail Ada Adriana Agnes Aisha Alexandra Alice Alicia Alina Alison Amanda Amelia Amina Amy Ana Anastasia Andrea Angela Angelika Anita
Anja Anke Ann Anna Anne Annette Antonia Ashley Astrid Aurora Ava Barbara Beatrice Beatriz Bettina Birgit Brenda Brigitte Camila Camille
Carla Carmen Carol Carolina Caroline Catherine Cecilia Celine Charlotte Chiara Chloe Christina Christine Claire Clara Claudia Cornelia
Cristina Daniela Danielle Deborah Diana Donna Doris Dorothy Eleanor Elena Elisa Elisabeth Elizabeth Ella Ellen Emilia Emily Emma Erika
Esther Eva Evelyn Fatima Fernanda Fiona Franziska Frieda Gabriela Gabriele Gisela Giulia Gloria Greta Hannah Heather Heidi Heike Helen
Helena Helga Ines Ingrid Irene Irina Isabel Isabella Isabelle Jacqueline Jana Jane Janet Janice Jennifer Jessica Joan Joanna Johanna
Josephine Joyce Juana Judith Julia Juliana Julie Karen Karin Katarzyna Kate Katharina Katherine Kathleen Katja Kelly Kimberly Kirsten
Klara Kristina Larissa Laura Lauren Lea Leila Lena Leticia Lina Linda Lisa Louise Lucia Lucy Luisa Magdalena Malgorzata Manuela Margaret
Margarita Maria Mariana Marie Marina Marlene Marta Martha Martina Mary Matilda Megan Melanie Melissa Mercedes Mia Michelle Miriam Monica
Monika Nadia Nadine Nancy Natalia Natalie Natasha Nicole Nina Nora Olga Olivia Pamela Patricia Paula Pauline Petra Pilar Priya Rachel
Raquel Rebecca Regina Renate Rita Rosa Ruth Sabine Samantha Sandra Sara Sarah Sharon Shirley Silvia Simone Sofia Sonja Sophia Sophie
Stephanie Susan Susanne Svetlana Sylvia Tamara Tanja Tatiana Teresa Theresa Ursula Ute Valentina Valeria Vanessa Vera Veronica Victoria
Virginia Viviana Wendy Yasmin Yolanda Yvonne Zoe Aaliyah Adaeze Agnieszka Amara Ananya Anjali Aoife Ayesha Ayşe Beata Chioma Deepika Divya
Dorota Elif Emine Ewa Fatma Freja Funmilayo Giorgia Gül Hanna Hatice Ilona Imani Ingeborg Ioana Jadwiga Kavita Khadija Lakshmi Layla Linnea
Mariam Meera Merve Milena Ngozi Niamh Nneka Noor Pooja Radha Saoirse Shreya Sigrid Sinead Solveig Sunita Thandiwe Wanjiru Zainab Zeynep""".split()
MALE = """
Aaron Abdullah Adam Adrian Ahmed Alan Albert Alberto Alejandro Alessandro Alex Alexander Alexandre Alfred Ali Amir Anders Andreas Andrew
Angelo Anthony Antoine Antonio Arjun Arnold Arthur Axel Benjamin Bernard Bernd Bill Björn Boris Brandon Brian Bruce Bruno Carl Carlos
Charles Christian Christoph Christopher Claude Craig Daniel Dave David Dennis Dieter Diego Dirk Dmitri Dominik Donald Douglas Eduardo
Edward Emil Emmanuel Enrique Eric Erik Ernst Eugene Fabian Felipe Felix Ferdinand Fernando Florian Francesco Francis Francisco Frank
Franz François Fred Frederick Friedrich Gabriel Gary George Georg Gerald Gerhard Giovanni Giuseppe Gregory Guillaume Gustav Günter Hans
Harold Harry Hassan Heinrich Heinz Helmut Henri Henry Herbert Hermann Hiroshi Horst Hugo Ibrahim Ignacio Igor Isaac Ivan Jack Jacob
Jakob James Jan Jason Javier Jean Jeffrey Jens Jeremy Jerry Jesse Jesús Jim Joachim Joe Joel Johann Johannes John Jonas Jonathan Jorge
Jose Josef Joseph Joshua José Juan Julian Jürgen Justin Kai Karl Keith Kenneth Kenji Kevin Klaus Konrad Kurt Kyle Lars Larry Laurent
Lawrence Leon Leonard Leonardo Liam Lorenzo Louis Luca Lucas Luigi Luis Lukas Manfred Manuel Marc Marcel Marco Marcus Mario Mark Markus
Martin Matteo Matthew Matthias Maurice Max Maximilian Michael Michel Miguel Mike Mohamed Mohammed Moritz Muhammad Mustafa Nathan Nicholas
Nick Nicolas Niklas Noah Norbert Olaf Oliver Omar Oscar Otto Pablo Patrick Paul Pavel Pedro Peter Philip Philipp Philippe Pierre Piotr
Rafael Rainer Ralf Ralph Ramon Raul Ravi Raymond René Ricardo Richard Robert Roberto Roger Roland Rolf Ronald Rudolf Russell Ryan Samuel
Scott Sean Sebastian Sergei Sergio Simon Stanley Stefan Stephen Steve Steven Sven Theodor Thomas Thorsten Timothy Tobias Tom Tomasz Tony
Udo Ulrich Uwe Victor Vincent Vladimir Volker Walter Werner Wilhelm William Wolfgang Xavier Yusuf Zachary Abdul Aditya Amit Andrzej Anil Arne
Ashok Bartosz Bilal Burak Cemal Chinedu Chukwuemeka Ciaran Declan Deepak Eamon Emeka Emre Erdal Faisal Farid Gaurav Grzegorz Hamza Håkan
Hussein Imran Ismail Jarosław Jerzy Karim Khalid Krzysztof Kwame Magnus Mahmoud Marek Mehmet Mihai Mikkel Murat Niall Nikolai Obinna Padraig
Paweł Rahul Rajesh Rashid Rohan Sanjay Seamus Sunil Suresh Tariq Thabo Tunde Vijay Vikram Wojciech Yiannis Zbigniew""".split()
SURNAMES = """
Adams Aguilar Ahmed Allen Alonso Alvarez Anderson Andersson Bailey Bauer Becker Bennett Bernard Bertrand Bianchi Blanc Bonnet Brooks Campbell
Carter Castillo Castro Chavez Chen Clark Clarke Collins Cooper Cruz Davies Davis Delgado Diaz Dubois Dupont Durand Díaz Edwards Evans
Fernandez Fernández Ferrari Fischer Flores Foster Fournier Garcia García Gomez Gonzales Gonzalez González Gutierrez Gómez Hansen Harris
Harrison Hernandez Hernández Herrera Hoffmann Hofmann Hughes Huber Ivanov Iyer Jackson Jansen Jenkins Jensen Jimenez Jiménez Johansson
Johnson Jones Kaiser Kaya Khan Kim Kovacs Kowalski Krause Krüger Kumar Lambert Larsen Lefebvre Lehmann Leroy Lewis Lopez López Maier
Marino Martinez Martínez Mayer Medina Mendoza Meyer Miller Mitchell Moreau Morales Moreno Morgan Morris Murphy Müller Muñoz Navarro Nelson
Nguyen Nielsen Novak Nowak O'Brien O'Connor Olsen Ortega Ortiz Patel Pereira Perez Peterson Petit Petrov Phillips Popov Pérez Ramirez
Ramos Ramírez Reyes Reynolds Rivera Roberts Robinson Rodriguez Rodríguez Rogers Romero Rossi Rousseau Ruiz Russo Sanchez Santos Sato
Schmid Schmidt Schmitt Schmitz Schneider Schröder Schulz Schwarz Silva Simpson Singh Smirnov Smith Souza Stewart Sullivan Sánchez Suzuki
Svensson Takahashi Tanaka Taylor Thompson Torres Tran Turner Vargas Vasquez Vogel Wagner Walker Wang Watson Weber Werner Williams Wilson
Wright Yamamoto Yilmaz Zhang Zimmermann""".split()
FEMALE_CYRILLIC = """
Александра Алина Алла Анастасия Ангелина Анна Валентина Валерия Варвара Вера Вероника Виктория Галина Дарья Диана Евгения Екатерина
Елена Елизавета Жанна Зинаида Зоя Инна Ирина Карина Кристина Ксения Лариса Лидия Людмила Маргарита Марина Мария Надежда Наталия Наталья
Нина Оксана Ольга Полина Раиса Светлана София Софья Тамара Татьяна Ульяна Юлия Яна""".split()
MALE_CYRILLIC = """
Александр Алексей Анатолий Андрей Антон Аркадий Артём Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир Владислав Вячеслав
Геннадий Георгий Григорий Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Леонид Максим Михаил Никита Николай Олег Павел
Пётр Роман Руслан Семён Сергей Станислав Степан Тимофей Фёдор Юрий Ярослав""".split()
SURNAMES_CYRILLIC = """
Алексеев Андреев Богданов Васильев Виноградов Волков Воробьёв Голубев Егоров Зайцев Иванов Иванова Козлов Козлова Кузнецов Кузнецова Лебедев
Макаров Михайлов Морозов Морозова Никитин Николаев Новиков Новикова Орлов Павлов Петров Петрова Попов Попова Семёнов Сидоров Смирнов Смирнова
Соколов Соколова Соловьёв Степанов Фёдоров Шевченко""".split()

#: Lists by kind of name and script. A name is replaced by another one of its list.
LISTS = {
    ("female", "Latin"): FEMALE, ("male", "Latin"): MALE, ("surname", "Latin"): SURNAMES,
    ("female", "Cyrillic"): FEMALE_CYRILLIC, ("male", "Cyrillic"): MALE_CYRILLIC, ("surname", "Cyrillic"): SURNAMES_CYRILLIC,
}
#: The list of each name in lower case. A name stands only in the first list that has it.
GROUPS: dict[str, tuple[str, str]] = {}
for _group, _names in LISTS.items():
    for _name in _names:
        GROUPS.setdefault(_name.lower(), _group)
NAMES = {group: [n for n in dict.fromkeys(names) if GROUPS[n.lower()] == group] for group, names in LISTS.items()}
FAMILY = {n.lower() for kind, script in LISTS if kind == "surname" for n in LISTS[kind, script]}
#: Latin letters without their accents.
PLAIN = {i: normalize("NFD", chr(i))[0] for i in range(0xC0, 0x250)}
GIVEN = {n.translate(PLAIN) for n, (kind, _) in GROUPS.items() if kind != "surname"}
#: Given names that are also words, places or brands; alone they are not taken for a person.
ALSO_WORDS = set("""ada alexandra ali amen andrea angelo aurora ava bill carol charlotte claire claude clara diana donna doris ella emil frank
gloria grant heather jack jan jean jersey joe joy kai kate kelly lea leon lina lucia luca marc marco marina mark martin max mercedes mia nick
oscar pilar regina rita rosa san santiago sara scott sofia sylvia ute vera victoria virginia yolanda zoe вера надежда роман софия виктория""".split())
#: Capitalised words that begin a sentence or title and are no part of the name behind them.
BEFORE = set("""a an and as at but by dear for from hello hi if in is it my no not of on or our so that the then this to was we when while with yes
your ask call meet see thank thanks tell der die das den dem ein eine und oder aber wenn mit von bei für hallo liebe lieber sehr le la les un une
et ou mais avec pour par chez bonjour cher chère el los las una y o pero con para por de del hola querido querida и а но в на с по от для""".split())
PARTICLES = "van|von|der|den|de|del|della|di|da|dos|du|la|le|bin|ibn|al|el|zu|ter|y"
ADDRESSED = r"(?:Mr|Mrs|Ms|Dr|Prof|Sr|Sra|Mme|Mlle)\.?|Miss|Herrn?|Frau|Señora?|Monsieur|Madame|Господин|Госпожа"

_upper = "".join(c for c in map(chr, range(0x590)) if c.isupper())
WORD = rf"[{_upper}][^\W\d_]*(?:['’-][{_upper}][^\W\d_]*)*"
RUN = re.compile(rf"(?<![\w@])(?:(?P<title>{ADDRESSED}) )?{WORD}(?:(?:(?<![^\W_].)\.)?(?: (?:{PARTICLES})){{0,3}} (?!(?:{ADDRESSED}) ){WORD})*(?![\w@])")
PART = re.compile(WORD)


def _person(words: list[str], titled: bool) -> tuple[int, int]:
    """The first word of a person's name among neighbouring capitalised words, and the one after its last."""
    known = [not GIVEN.isdisjoint(w.translate(PLAIN).split("-")) for w in words]
    first = 0 if titled else next((i for i, k in enumerate(known) if k), len(words))
    if first == len(words):
        # No given name is known: a known surname tells that the word beside it is one.
        last = next((i for i, w in enumerate(words) if w in FAMILY), -1)
        if last < 0 or len(words) == 1:
            return 0, 0
        if last and words[last - 1] not in BEFORE:
            return last - 1, last + 1
        return last, min(last + 2, len(words))
    end = first + 1
    while end < len(words) and (known[end] or len(words[end]) == 1):
        end += 1
    surname = end < len(words) and words[end] not in BEFORE
    end += surname
    while end < len(words) and (words[end] in FAMILY or words[end].endswith(("вич", "вна"))):
        end += 1
    if first and words[first - 1] in FAMILY:
        first -= 1
    if end - first == 1 and not titled and words[first] in ALSO_WORDS:
        return 0, 0
    return first, end


def find_names(text: str) -> list[tuple[int, int]]:
    """Where names of persons begin and end in ``text``, in order and apart from each other."""
    found, rest, persons = [], [], set()
    for run in RUN.finditer(text):
        at = run.end("title") + 1 if run["title"] else run.start()
        parts = list(PART.finditer(text, at, run.end()))
        words = [p[0].lower() for p in parts]
        done = 0
        while done < len(words):
            first, end = (done + i for i in _person(words[done:], bool(run["title"]) and not done))
            if end == done:
                first = end = len(words)
            else:
                found.append((parts[first].start(), parts[end - 1].end()))
                persons.update(w for w in words[first:end] if end - first > 1 and len(w) > 2)
            rest += zip(words[done:first], parts[done:first], strict=True)
            done = end
    if persons:
        found += [p.span() for w, p in rest if w in persons]
    return sorted(found)
